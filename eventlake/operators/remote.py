"""Enrich rows by calling a user-supplied function, such as a web service client."""

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventlake.functions.json import parse_strict
from eventlake.operators.columns import compute_once

# Takes a JSON request body; returns a status code and a JSON response body.
JsonClient = Callable[[str], tuple[int, str | bytes | None]]

STATUS_OK = 200
STATUS_CALL_FAILED = 500
STATUS_INVALID_RESPONSE = 502


def enrich_with_function(
    df: DataFrame,
    request: Column,
    client_factory: Callable[[], JsonClient],
    response_schema: str,
) -> DataFrame:
    """Send each row's ``request`` to a client, and add ``status`` and the response fields.

    ``client_factory`` runs once per task. A call that raises gets status 500, and a response that doesn't match
    ``response_schema`` gets 502. Neither is retried or affects other rows. The fields are null unless the
    status is 200, and overwrite columns of the same name. Null requests are skipped and get a null status.
    """

    @F.pandas_udf("status int, body string")
    def send_requests(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        client = client_factory()
        for requests in batches:
            yield pd.DataFrame(
                [_call_safely(client, payload) for payload in requests],
                columns=["status", "body"],
            )

    # Marked non-deterministic so that the optimizer never repeats a call.
    responses = df.withColumn("_reply", send_requests.asNondeterministic()(request))
    is_ok = F.col("_reply.status") == STATUS_OK
    parsed_df = compute_once(
        responses,
        "_answer",
        F.when(is_ok, parse_strict(F.col("_reply.body"), response_schema)),
    )
    status = F.when(
        is_ok & F.col("_answer").isNull(), STATUS_INVALID_RESPONSE
    ).otherwise(F.col("_reply.status"))
    fields = {
        name: F.col("_answer")[name]
        for name in StructType.fromDDL(response_schema).names
    }
    return parsed_df.withColumns({"status": status} | fields).drop("_reply", "_answer")


def _call_safely(
    client: JsonClient, request: str | None
) -> tuple[int | None, str | None]:
    if pd.isna(request):
        return None, None
    try:
        status, body = client(request)
        text = body.decode(errors="replace") if isinstance(body, bytes) else body
        return int(status), text if isinstance(text, str) else None
    except Exception:
        return STATUS_CALL_FAILED, None
