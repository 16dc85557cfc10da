WITH labels AS (
    SELECT regexp_extract(line_text, '(n[0-9]+)\s+([ \S]+)', 1) AS uid,
        arg_max(regexp_extract(line_text, '(n[0-9]+)\s+([ \S]+)', 2), line_no) AS label
    FROM label_name_lines GROUP BY uid
), classes AS (
    SELECT try_cast(split_part(line_text, ': ', 2) AS INT) AS class_id,
        arg_max(trim(split_part(next_line, ': ', 2), '" '), line_no) AS uid
    FROM (SELECT *, lead(line_text) OVER (ORDER BY line_no) AS next_line FROM class_map_lines)
    WHERE starts_with(line_text, '  target_class:') GROUP BY class_id
)
SELECT class_id, uid, label FROM classes JOIN labels USING (uid)
