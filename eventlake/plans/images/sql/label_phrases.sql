-- uses: label_lookup_build
SELECT class_id, lower(split_part(label, ', ', 1)) AS noun,
    ends_with(noun, 's') AND right(noun, 2) NOT IN ('ss', 'us', 'is') AS is_plural,
    CASE WHEN is_plural THEN '' WHEN left(noun, 1) IN ('a', 'e', 'i', 'o', 'u') THEN 'an ' ELSE 'a ' END || noun AS phrase
FROM label_lookup_build
