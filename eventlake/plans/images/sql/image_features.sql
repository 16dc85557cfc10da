-- The 64 block means of every valid image. Bytes are read from the content's hexadecimal form.
WITH headers AS (
    SELECT url, hex(content) AS digits,
        regexp_extract(digits, '^50350A(3[0-9]){1,9}20(3[0-9]){1,9}0A3235350A') AS header,
        regexp_extract_all(decode(unhex(header)), '[0-9]+') AS numbers,
        numbers[2]::BIGINT AS width, numbers[3]::BIGINT AS height
    FROM stored_objects
), pixels AS (
    SELECT url, width, height, unnest(range(width * height)) AS pixel_no,
        unnest(regexp_extract_all(substr(digits, length(header) + 1), '..')) AS pixel
    FROM headers
    WHERE width > 0 AND height > 0 AND width % 8 = 0 AND height % 8 = 0
        AND length(digits) - length(header) = 2 * width * height
), blocks AS (
    SELECT url, pixel_no // width // (height // 8) * 8 + pixel_no % width // (width // 8) AS block_no,
        avg(('0x' || pixel)::INT) / 255 AS feature
    FROM pixels GROUP BY ALL
)
SELECT url, list(feature ORDER BY block_no) AS features FROM blocks GROUP BY url
