"""Reusable DataFrame transformations.

The top-level modules are generic: skew-resistant lookups, ordered scans and grid components. The subpackages
``fleet``, ``storage`` and ``images`` contain the operators for each event type. Row-wise operators pass
unknown columns through and support both batch and streaming DataFrames.
"""
