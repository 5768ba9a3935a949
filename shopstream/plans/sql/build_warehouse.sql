WITH lines AS (
    SELECT folder, file_name, line_no, line,
           (length(line) - length(replace(line, '"', ''))) % 2 = 1 AS unclosed
    FROM landing_lines
),
split AS (
    SELECT *, regexp_extract_all(',' || CASE WHEN unclosed THEN line || '"' ELSE line END,
                                 ',((?:[^,"]+|"[^"]*")*)', 1) AS fields
    FROM lines
),
headers AS (
    SELECT folder, file_name, list_transform(fields, lambda f: CASE WHEN f = '' THEN NULL WHEN regexp_full_match(f, '"(?:[^"]|"")*"') THEN replace(f[2:-2], '""', '"') WHEN NOT contains(f, '"') THEN f ELSE regexp_replace(f, '"([^"]*)"', '\1', 'g') END) AS header
    FROM split WHERE line_no = 1
),
with_header AS (
    SELECT s.*, h.header FROM split AS s LEFT JOIN headers AS h USING (folder, file_name)
),
checked AS (
    SELECT *,
           CASE WHEN line_no = 1 THEN NULL
                WHEN unclosed THEN 'unclosed_quote'
                WHEN header IS NULL OR len(fields) <> len(header) THEN 'field_count'
                WHEN least(CASE WHEN (CASE WHEN coalesce(list_position(header, 'event_time'), 0) > 0 THEN fields[coalesce(list_position(header, 'event_time'), 0)] END) <> '' AND (CASE WHEN regexp_full_match(CASE WHEN (CASE WHEN coalesce(list_position(header, 'event_time'), 0) > 0 THEN fields[coalesce(list_position(header, 'event_time'), 0)] END) = '' THEN NULL WHEN regexp_full_match((CASE WHEN coalesce(list_position(header, 'event_time'), 0) > 0 THEN fields[coalesce(list_position(header, 'event_time'), 0)] END), '"(?:[^"]|"")*"') THEN replace((CASE WHEN coalesce(list_position(header, 'event_time'), 0) > 0 THEN fields[coalesce(list_position(header, 'event_time'), 0)] END)[2:-2], '""', '"') WHEN NOT contains((CASE WHEN coalesce(list_position(header, 'event_time'), 0) > 0 THEN fields[coalesce(list_position(header, 'event_time'), 0)] END), '"') THEN (CASE WHEN coalesce(list_position(header, 'event_time'), 0) > 0 THEN fields[coalesce(list_position(header, 'event_time'), 0)] END) ELSE regexp_replace((CASE WHEN coalesce(list_position(header, 'event_time'), 0) > 0 THEN fields[coalesce(list_position(header, 'event_time'), 0)] END), '"([^"]*)"', '\1', 'g') END, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?(?: UTC|[+-][0-9]{2}(?::[0-9]{2})?)?') THEN try_cast(CASE WHEN regexp_matches(CASE WHEN (CASE WHEN coalesce(list_position(header, 'event_time'), 0) > 0 THEN fields[coalesce(list_position(header, 'event_time'), 0)] END) = '' THEN NULL WHEN regexp_full_match((CASE WHEN coalesce(list_position(header, 'event_time'), 0) > 0 THEN fields[coalesce(list_position(header, 'event_time'), 0)] END), '"(?:[^"]|"")*"') THEN replace((CASE WHEN coalesce(list_position(header, 'event_time'), 0) > 0 THEN fields[coalesce(list_position(header, 'event_time'), 0)] END)[2:-2], '""', '"') WHEN NOT contains((CASE WHEN coalesce(list_position(header, 'event_time'), 0) > 0 THEN fields[coalesce(list_position(header, 'event_time'), 0)] END), '"') THEN (CASE WHEN coalesce(list_position(header, 'event_time'), 0) > 0 THEN fields[coalesce(list_position(header, 'event_time'), 0)] END) ELSE regexp_replace((CASE WHEN coalesce(list_position(header, 'event_time'), 0) > 0 THEN fields[coalesce(list_position(header, 'event_time'), 0)] END), '"([^"]*)"', '\1', 'g') END, '(?: UTC|[+-][0-9]{2}(?::[0-9]{2})?)$') THEN CASE WHEN (CASE WHEN coalesce(list_position(header, 'event_time'), 0) > 0 THEN fields[coalesce(list_position(header, 'event_time'), 0)] END) = '' THEN NULL WHEN regexp_full_match((CASE WHEN coalesce(list_position(header, 'event_time'), 0) > 0 THEN fields[coalesce(list_position(header, 'event_time'), 0)] END), '"(?:[^"]|"")*"') THEN replace((CASE WHEN coalesce(list_position(header, 'event_time'), 0) > 0 THEN fields[coalesce(list_position(header, 'event_time'), 0)] END)[2:-2], '""', '"') WHEN NOT contains((CASE WHEN coalesce(list_position(header, 'event_time'), 0) > 0 THEN fields[coalesce(list_position(header, 'event_time'), 0)] END), '"') THEN (CASE WHEN coalesce(list_position(header, 'event_time'), 0) > 0 THEN fields[coalesce(list_position(header, 'event_time'), 0)] END) ELSE regexp_replace((CASE WHEN coalesce(list_position(header, 'event_time'), 0) > 0 THEN fields[coalesce(list_position(header, 'event_time'), 0)] END), '"([^"]*)"', '\1', 'g') END ELSE CASE WHEN (CASE WHEN coalesce(list_position(header, 'event_time'), 0) > 0 THEN fields[coalesce(list_position(header, 'event_time'), 0)] END) = '' THEN NULL WHEN regexp_full_match((CASE WHEN coalesce(list_position(header, 'event_time'), 0) > 0 THEN fields[coalesce(list_position(header, 'event_time'), 0)] END), '"(?:[^"]|"")*"') THEN replace((CASE WHEN coalesce(list_position(header, 'event_time'), 0) > 0 THEN fields[coalesce(list_position(header, 'event_time'), 0)] END)[2:-2], '""', '"') WHEN NOT contains((CASE WHEN coalesce(list_position(header, 'event_time'), 0) > 0 THEN fields[coalesce(list_position(header, 'event_time'), 0)] END), '"') THEN (CASE WHEN coalesce(list_position(header, 'event_time'), 0) > 0 THEN fields[coalesce(list_position(header, 'event_time'), 0)] END) ELSE regexp_replace((CASE WHEN coalesce(list_position(header, 'event_time'), 0) > 0 THEN fields[coalesce(list_position(header, 'event_time'), 0)] END), '"([^"]*)"', '\1', 'g') END || ' UTC' END AS TIMESTAMPTZ) END) IS NULL THEN coalesce(list_position(header, 'event_time'), 0) END, CASE WHEN (CASE WHEN coalesce(list_position(header, 'product_id'), 0) > 0 THEN fields[coalesce(list_position(header, 'product_id'), 0)] END) <> '' AND (CASE WHEN regexp_full_match(CASE WHEN (CASE WHEN coalesce(list_position(header, 'product_id'), 0) > 0 THEN fields[coalesce(list_position(header, 'product_id'), 0)] END) = '' THEN NULL WHEN regexp_full_match((CASE WHEN coalesce(list_position(header, 'product_id'), 0) > 0 THEN fields[coalesce(list_position(header, 'product_id'), 0)] END), '"(?:[^"]|"")*"') THEN replace((CASE WHEN coalesce(list_position(header, 'product_id'), 0) > 0 THEN fields[coalesce(list_position(header, 'product_id'), 0)] END)[2:-2], '""', '"') WHEN NOT contains((CASE WHEN coalesce(list_position(header, 'product_id'), 0) > 0 THEN fields[coalesce(list_position(header, 'product_id'), 0)] END), '"') THEN (CASE WHEN coalesce(list_position(header, 'product_id'), 0) > 0 THEN fields[coalesce(list_position(header, 'product_id'), 0)] END) ELSE regexp_replace((CASE WHEN coalesce(list_position(header, 'product_id'), 0) > 0 THEN fields[coalesce(list_position(header, 'product_id'), 0)] END), '"([^"]*)"', '\1', 'g') END, '[+-]?[0-9]+') THEN try_cast(CASE WHEN (CASE WHEN coalesce(list_position(header, 'product_id'), 0) > 0 THEN fields[coalesce(list_position(header, 'product_id'), 0)] END) = '' THEN NULL WHEN regexp_full_match((CASE WHEN coalesce(list_position(header, 'product_id'), 0) > 0 THEN fields[coalesce(list_position(header, 'product_id'), 0)] END), '"(?:[^"]|"")*"') THEN replace((CASE WHEN coalesce(list_position(header, 'product_id'), 0) > 0 THEN fields[coalesce(list_position(header, 'product_id'), 0)] END)[2:-2], '""', '"') WHEN NOT contains((CASE WHEN coalesce(list_position(header, 'product_id'), 0) > 0 THEN fields[coalesce(list_position(header, 'product_id'), 0)] END), '"') THEN (CASE WHEN coalesce(list_position(header, 'product_id'), 0) > 0 THEN fields[coalesce(list_position(header, 'product_id'), 0)] END) ELSE regexp_replace((CASE WHEN coalesce(list_position(header, 'product_id'), 0) > 0 THEN fields[coalesce(list_position(header, 'product_id'), 0)] END), '"([^"]*)"', '\1', 'g') END AS INTEGER) END) IS NULL THEN coalesce(list_position(header, 'product_id'), 0) END, CASE WHEN (CASE WHEN coalesce(list_position(header, 'price'), 0) > 0 THEN fields[coalesce(list_position(header, 'price'), 0)] END) <> '' AND (CASE WHEN regexp_full_match(CASE WHEN (CASE WHEN coalesce(list_position(header, 'price'), 0) > 0 THEN fields[coalesce(list_position(header, 'price'), 0)] END) = '' THEN NULL WHEN regexp_full_match((CASE WHEN coalesce(list_position(header, 'price'), 0) > 0 THEN fields[coalesce(list_position(header, 'price'), 0)] END), '"(?:[^"]|"")*"') THEN replace((CASE WHEN coalesce(list_position(header, 'price'), 0) > 0 THEN fields[coalesce(list_position(header, 'price'), 0)] END)[2:-2], '""', '"') WHEN NOT contains((CASE WHEN coalesce(list_position(header, 'price'), 0) > 0 THEN fields[coalesce(list_position(header, 'price'), 0)] END), '"') THEN (CASE WHEN coalesce(list_position(header, 'price'), 0) > 0 THEN fields[coalesce(list_position(header, 'price'), 0)] END) ELSE regexp_replace((CASE WHEN coalesce(list_position(header, 'price'), 0) > 0 THEN fields[coalesce(list_position(header, 'price'), 0)] END), '"([^"]*)"', '\1', 'g') END, '-?[0-9]+(?:\.[0-9]+)?') THEN try_cast(round(try_cast(CASE WHEN (CASE WHEN coalesce(list_position(header, 'price'), 0) > 0 THEN fields[coalesce(list_position(header, 'price'), 0)] END) = '' THEN NULL WHEN regexp_full_match((CASE WHEN coalesce(list_position(header, 'price'), 0) > 0 THEN fields[coalesce(list_position(header, 'price'), 0)] END), '"(?:[^"]|"")*"') THEN replace((CASE WHEN coalesce(list_position(header, 'price'), 0) > 0 THEN fields[coalesce(list_position(header, 'price'), 0)] END)[2:-2], '""', '"') WHEN NOT contains((CASE WHEN coalesce(list_position(header, 'price'), 0) > 0 THEN fields[coalesce(list_position(header, 'price'), 0)] END), '"') THEN (CASE WHEN coalesce(list_position(header, 'price'), 0) > 0 THEN fields[coalesce(list_position(header, 'price'), 0)] END) ELSE regexp_replace((CASE WHEN coalesce(list_position(header, 'price'), 0) > 0 THEN fields[coalesce(list_position(header, 'price'), 0)] END), '"([^"]*)"', '\1', 'g') END AS DECIMAL(38, 16)), 2) AS DECIMAL(10, 2)) END) IS NULL THEN coalesce(list_position(header, 'price'), 0) END, CASE WHEN (CASE WHEN coalesce(list_position(header, 'user_id'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_id'), 0)] END) <> '' AND (CASE WHEN regexp_full_match(CASE WHEN (CASE WHEN coalesce(list_position(header, 'user_id'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_id'), 0)] END) = '' THEN NULL WHEN regexp_full_match((CASE WHEN coalesce(list_position(header, 'user_id'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_id'), 0)] END), '"(?:[^"]|"")*"') THEN replace((CASE WHEN coalesce(list_position(header, 'user_id'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_id'), 0)] END)[2:-2], '""', '"') WHEN NOT contains((CASE WHEN coalesce(list_position(header, 'user_id'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_id'), 0)] END), '"') THEN (CASE WHEN coalesce(list_position(header, 'user_id'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_id'), 0)] END) ELSE regexp_replace((CASE WHEN coalesce(list_position(header, 'user_id'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_id'), 0)] END), '"([^"]*)"', '\1', 'g') END, '[+-]?[0-9]+') THEN try_cast(CASE WHEN (CASE WHEN coalesce(list_position(header, 'user_id'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_id'), 0)] END) = '' THEN NULL WHEN regexp_full_match((CASE WHEN coalesce(list_position(header, 'user_id'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_id'), 0)] END), '"(?:[^"]|"")*"') THEN replace((CASE WHEN coalesce(list_position(header, 'user_id'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_id'), 0)] END)[2:-2], '""', '"') WHEN NOT contains((CASE WHEN coalesce(list_position(header, 'user_id'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_id'), 0)] END), '"') THEN (CASE WHEN coalesce(list_position(header, 'user_id'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_id'), 0)] END) ELSE regexp_replace((CASE WHEN coalesce(list_position(header, 'user_id'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_id'), 0)] END), '"([^"]*)"', '\1', 'g') END AS BIGINT) END) IS NULL THEN coalesce(list_position(header, 'user_id'), 0) END, CASE WHEN (CASE WHEN coalesce(list_position(header, 'category_id'), 0) > 0 THEN fields[coalesce(list_position(header, 'category_id'), 0)] END) <> '' AND (CASE WHEN regexp_full_match(CASE WHEN (CASE WHEN coalesce(list_position(header, 'category_id'), 0) > 0 THEN fields[coalesce(list_position(header, 'category_id'), 0)] END) = '' THEN NULL WHEN regexp_full_match((CASE WHEN coalesce(list_position(header, 'category_id'), 0) > 0 THEN fields[coalesce(list_position(header, 'category_id'), 0)] END), '"(?:[^"]|"")*"') THEN replace((CASE WHEN coalesce(list_position(header, 'category_id'), 0) > 0 THEN fields[coalesce(list_position(header, 'category_id'), 0)] END)[2:-2], '""', '"') WHEN NOT contains((CASE WHEN coalesce(list_position(header, 'category_id'), 0) > 0 THEN fields[coalesce(list_position(header, 'category_id'), 0)] END), '"') THEN (CASE WHEN coalesce(list_position(header, 'category_id'), 0) > 0 THEN fields[coalesce(list_position(header, 'category_id'), 0)] END) ELSE regexp_replace((CASE WHEN coalesce(list_position(header, 'category_id'), 0) > 0 THEN fields[coalesce(list_position(header, 'category_id'), 0)] END), '"([^"]*)"', '\1', 'g') END, '[+-]?[0-9]+') THEN try_cast(CASE WHEN (CASE WHEN coalesce(list_position(header, 'category_id'), 0) > 0 THEN fields[coalesce(list_position(header, 'category_id'), 0)] END) = '' THEN NULL WHEN regexp_full_match((CASE WHEN coalesce(list_position(header, 'category_id'), 0) > 0 THEN fields[coalesce(list_position(header, 'category_id'), 0)] END), '"(?:[^"]|"")*"') THEN replace((CASE WHEN coalesce(list_position(header, 'category_id'), 0) > 0 THEN fields[coalesce(list_position(header, 'category_id'), 0)] END)[2:-2], '""', '"') WHEN NOT contains((CASE WHEN coalesce(list_position(header, 'category_id'), 0) > 0 THEN fields[coalesce(list_position(header, 'category_id'), 0)] END), '"') THEN (CASE WHEN coalesce(list_position(header, 'category_id'), 0) > 0 THEN fields[coalesce(list_position(header, 'category_id'), 0)] END) ELSE regexp_replace((CASE WHEN coalesce(list_position(header, 'category_id'), 0) > 0 THEN fields[coalesce(list_position(header, 'category_id'), 0)] END), '"([^"]*)"', '\1', 'g') END AS BIGINT) END) IS NULL THEN coalesce(list_position(header, 'category_id'), 0) END, CASE WHEN (CASE WHEN coalesce(list_position(header, 'user_session'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_session'), 0)] END) <> '' AND (CASE WHEN regexp_full_match(CASE WHEN (CASE WHEN coalesce(list_position(header, 'user_session'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_session'), 0)] END) = '' THEN NULL WHEN regexp_full_match((CASE WHEN coalesce(list_position(header, 'user_session'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_session'), 0)] END), '"(?:[^"]|"")*"') THEN replace((CASE WHEN coalesce(list_position(header, 'user_session'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_session'), 0)] END)[2:-2], '""', '"') WHEN NOT contains((CASE WHEN coalesce(list_position(header, 'user_session'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_session'), 0)] END), '"') THEN (CASE WHEN coalesce(list_position(header, 'user_session'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_session'), 0)] END) ELSE regexp_replace((CASE WHEN coalesce(list_position(header, 'user_session'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_session'), 0)] END), '"([^"]*)"', '\1', 'g') END, '\{(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12})\}|(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12})') THEN substr(lower(replace(replace(replace(CASE WHEN (CASE WHEN coalesce(list_position(header, 'user_session'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_session'), 0)] END) = '' THEN NULL WHEN regexp_full_match((CASE WHEN coalesce(list_position(header, 'user_session'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_session'), 0)] END), '"(?:[^"]|"")*"') THEN replace((CASE WHEN coalesce(list_position(header, 'user_session'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_session'), 0)] END)[2:-2], '""', '"') WHEN NOT contains((CASE WHEN coalesce(list_position(header, 'user_session'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_session'), 0)] END), '"') THEN (CASE WHEN coalesce(list_position(header, 'user_session'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_session'), 0)] END) ELSE regexp_replace((CASE WHEN coalesce(list_position(header, 'user_session'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_session'), 0)] END), '"([^"]*)"', '\1', 'g') END, '{', ''), '}', ''), '-', '')), 1, 8) || '-' || substr(lower(replace(replace(replace(CASE WHEN (CASE WHEN coalesce(list_position(header, 'user_session'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_session'), 0)] END) = '' THEN NULL WHEN regexp_full_match((CASE WHEN coalesce(list_position(header, 'user_session'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_session'), 0)] END), '"(?:[^"]|"")*"') THEN replace((CASE WHEN coalesce(list_position(header, 'user_session'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_session'), 0)] END)[2:-2], '""', '"') WHEN NOT contains((CASE WHEN coalesce(list_position(header, 'user_session'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_session'), 0)] END), '"') THEN (CASE WHEN coalesce(list_position(header, 'user_session'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_session'), 0)] END) ELSE regexp_replace((CASE WHEN coalesce(list_position(header, 'user_session'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_session'), 0)] END), '"([^"]*)"', '\1', 'g') END, '{', ''), '}', ''), '-', '')), 9, 4) || '-' || substr(lower(replace(replace(replace(CASE WHEN (CASE WHEN coalesce(list_position(header, 'user_session'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_session'), 0)] END) = '' THEN NULL WHEN regexp_full_match((CASE WHEN coalesce(list_position(header, 'user_session'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_session'), 0)] END), '"(?:[^"]|"")*"') THEN replace((CASE WHEN coalesce(list_position(header, 'user_session'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_session'), 0)] END)[2:-2], '""', '"') WHEN NOT contains((CASE WHEN coalesce(list_position(header, 'user_session'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_session'), 0)] END), '"') THEN (CASE WHEN coalesce(list_position(header, 'user_session'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_session'), 0)] END) ELSE regexp_replace((CASE WHEN coalesce(list_position(header, 'user_session'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_session'), 0)] END), '"([^"]*)"', '\1', 'g') END, '{', ''), '}', ''), '-', '')), 13, 4) || '-' || substr(lower(replace(replace(replace(CASE WHEN (CASE WHEN coalesce(list_position(header, 'user_session'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_session'), 0)] END) = '' THEN NULL WHEN regexp_full_match((CASE WHEN coalesce(list_position(header, 'user_session'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_session'), 0)] END), '"(?:[^"]|"")*"') THEN replace((CASE WHEN coalesce(list_position(header, 'user_session'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_session'), 0)] END)[2:-2], '""', '"') WHEN NOT contains((CASE WHEN coalesce(list_position(header, 'user_session'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_session'), 0)] END), '"') THEN (CASE WHEN coalesce(list_position(header, 'user_session'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_session'), 0)] END) ELSE regexp_replace((CASE WHEN coalesce(list_position(header, 'user_session'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_session'), 0)] END), '"([^"]*)"', '\1', 'g') END, '{', ''), '}', ''), '-', '')), 17, 4) || '-' || substr(lower(replace(replace(replace(CASE WHEN (CASE WHEN coalesce(list_position(header, 'user_session'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_session'), 0)] END) = '' THEN NULL WHEN regexp_full_match((CASE WHEN coalesce(list_position(header, 'user_session'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_session'), 0)] END), '"(?:[^"]|"")*"') THEN replace((CASE WHEN coalesce(list_position(header, 'user_session'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_session'), 0)] END)[2:-2], '""', '"') WHEN NOT contains((CASE WHEN coalesce(list_position(header, 'user_session'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_session'), 0)] END), '"') THEN (CASE WHEN coalesce(list_position(header, 'user_session'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_session'), 0)] END) ELSE regexp_replace((CASE WHEN coalesce(list_position(header, 'user_session'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_session'), 0)] END), '"([^"]*)"', '\1', 'g') END, '{', ''), '}', ''), '-', '')), 21, 12) END) IS NULL THEN coalesce(list_position(header, 'user_session'), 0) END) IS NOT NULL THEN header[least(CASE WHEN (CASE WHEN coalesce(list_position(header, 'event_time'), 0) > 0 THEN fields[coalesce(list_position(header, 'event_time'), 0)] END) <> '' AND (CASE WHEN regexp_full_match(CASE WHEN (CASE WHEN coalesce(list_position(header, 'event_time'), 0) > 0 THEN fields[coalesce(list_position(header, 'event_time'), 0)] END) = '' THEN NULL WHEN regexp_full_match((CASE WHEN coalesce(list_position(header, 'event_time'), 0) > 0 THEN fields[coalesce(list_position(header, 'event_time'), 0)] END), '"(?:[^"]|"")*"') THEN replace((CASE WHEN coalesce(list_position(header, 'event_time'), 0) > 0 THEN fields[coalesce(list_position(header, 'event_time'), 0)] END)[2:-2], '""', '"') WHEN NOT contains((CASE WHEN coalesce(list_position(header, 'event_time'), 0) > 0 THEN fields[coalesce(list_position(header, 'event_time'), 0)] END), '"') THEN (CASE WHEN coalesce(list_position(header, 'event_time'), 0) > 0 THEN fields[coalesce(list_position(header, 'event_time'), 0)] END) ELSE regexp_replace((CASE WHEN coalesce(list_position(header, 'event_time'), 0) > 0 THEN fields[coalesce(list_position(header, 'event_time'), 0)] END), '"([^"]*)"', '\1', 'g') END, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?(?: UTC|[+-][0-9]{2}(?::[0-9]{2})?)?') THEN try_cast(CASE WHEN regexp_matches(CASE WHEN (CASE WHEN coalesce(list_position(header, 'event_time'), 0) > 0 THEN fields[coalesce(list_position(header, 'event_time'), 0)] END) = '' THEN NULL WHEN regexp_full_match((CASE WHEN coalesce(list_position(header, 'event_time'), 0) > 0 THEN fields[coalesce(list_position(header, 'event_time'), 0)] END), '"(?:[^"]|"")*"') THEN replace((CASE WHEN coalesce(list_position(header, 'event_time'), 0) > 0 THEN fields[coalesce(list_position(header, 'event_time'), 0)] END)[2:-2], '""', '"') WHEN NOT contains((CASE WHEN coalesce(list_position(header, 'event_time'), 0) > 0 THEN fields[coalesce(list_position(header, 'event_time'), 0)] END), '"') THEN (CASE WHEN coalesce(list_position(header, 'event_time'), 0) > 0 THEN fields[coalesce(list_position(header, 'event_time'), 0)] END) ELSE regexp_replace((CASE WHEN coalesce(list_position(header, 'event_time'), 0) > 0 THEN fields[coalesce(list_position(header, 'event_time'), 0)] END), '"([^"]*)"', '\1', 'g') END, '(?: UTC|[+-][0-9]{2}(?::[0-9]{2})?)$') THEN CASE WHEN (CASE WHEN coalesce(list_position(header, 'event_time'), 0) > 0 THEN fields[coalesce(list_position(header, 'event_time'), 0)] END) = '' THEN NULL WHEN regexp_full_match((CASE WHEN coalesce(list_position(header, 'event_time'), 0) > 0 THEN fields[coalesce(list_position(header, 'event_time'), 0)] END), '"(?:[^"]|"")*"') THEN replace((CASE WHEN coalesce(list_position(header, 'event_time'), 0) > 0 THEN fields[coalesce(list_position(header, 'event_time'), 0)] END)[2:-2], '""', '"') WHEN NOT contains((CASE WHEN coalesce(list_position(header, 'event_time'), 0) > 0 THEN fields[coalesce(list_position(header, 'event_time'), 0)] END), '"') THEN (CASE WHEN coalesce(list_position(header, 'event_time'), 0) > 0 THEN fields[coalesce(list_position(header, 'event_time'), 0)] END) ELSE regexp_replace((CASE WHEN coalesce(list_position(header, 'event_time'), 0) > 0 THEN fields[coalesce(list_position(header, 'event_time'), 0)] END), '"([^"]*)"', '\1', 'g') END ELSE CASE WHEN (CASE WHEN coalesce(list_position(header, 'event_time'), 0) > 0 THEN fields[coalesce(list_position(header, 'event_time'), 0)] END) = '' THEN NULL WHEN regexp_full_match((CASE WHEN coalesce(list_position(header, 'event_time'), 0) > 0 THEN fields[coalesce(list_position(header, 'event_time'), 0)] END), '"(?:[^"]|"")*"') THEN replace((CASE WHEN coalesce(list_position(header, 'event_time'), 0) > 0 THEN fields[coalesce(list_position(header, 'event_time'), 0)] END)[2:-2], '""', '"') WHEN NOT contains((CASE WHEN coalesce(list_position(header, 'event_time'), 0) > 0 THEN fields[coalesce(list_position(header, 'event_time'), 0)] END), '"') THEN (CASE WHEN coalesce(list_position(header, 'event_time'), 0) > 0 THEN fields[coalesce(list_position(header, 'event_time'), 0)] END) ELSE regexp_replace((CASE WHEN coalesce(list_position(header, 'event_time'), 0) > 0 THEN fields[coalesce(list_position(header, 'event_time'), 0)] END), '"([^"]*)"', '\1', 'g') END || ' UTC' END AS TIMESTAMPTZ) END) IS NULL THEN coalesce(list_position(header, 'event_time'), 0) END, CASE WHEN (CASE WHEN coalesce(list_position(header, 'product_id'), 0) > 0 THEN fields[coalesce(list_position(header, 'product_id'), 0)] END) <> '' AND (CASE WHEN regexp_full_match(CASE WHEN (CASE WHEN coalesce(list_position(header, 'product_id'), 0) > 0 THEN fields[coalesce(list_position(header, 'product_id'), 0)] END) = '' THEN NULL WHEN regexp_full_match((CASE WHEN coalesce(list_position(header, 'product_id'), 0) > 0 THEN fields[coalesce(list_position(header, 'product_id'), 0)] END), '"(?:[^"]|"")*"') THEN replace((CASE WHEN coalesce(list_position(header, 'product_id'), 0) > 0 THEN fields[coalesce(list_position(header, 'product_id'), 0)] END)[2:-2], '""', '"') WHEN NOT contains((CASE WHEN coalesce(list_position(header, 'product_id'), 0) > 0 THEN fields[coalesce(list_position(header, 'product_id'), 0)] END), '"') THEN (CASE WHEN coalesce(list_position(header, 'product_id'), 0) > 0 THEN fields[coalesce(list_position(header, 'product_id'), 0)] END) ELSE regexp_replace((CASE WHEN coalesce(list_position(header, 'product_id'), 0) > 0 THEN fields[coalesce(list_position(header, 'product_id'), 0)] END), '"([^"]*)"', '\1', 'g') END, '[+-]?[0-9]+') THEN try_cast(CASE WHEN (CASE WHEN coalesce(list_position(header, 'product_id'), 0) > 0 THEN fields[coalesce(list_position(header, 'product_id'), 0)] END) = '' THEN NULL WHEN regexp_full_match((CASE WHEN coalesce(list_position(header, 'product_id'), 0) > 0 THEN fields[coalesce(list_position(header, 'product_id'), 0)] END), '"(?:[^"]|"")*"') THEN replace((CASE WHEN coalesce(list_position(header, 'product_id'), 0) > 0 THEN fields[coalesce(list_position(header, 'product_id'), 0)] END)[2:-2], '""', '"') WHEN NOT contains((CASE WHEN coalesce(list_position(header, 'product_id'), 0) > 0 THEN fields[coalesce(list_position(header, 'product_id'), 0)] END), '"') THEN (CASE WHEN coalesce(list_position(header, 'product_id'), 0) > 0 THEN fields[coalesce(list_position(header, 'product_id'), 0)] END) ELSE regexp_replace((CASE WHEN coalesce(list_position(header, 'product_id'), 0) > 0 THEN fields[coalesce(list_position(header, 'product_id'), 0)] END), '"([^"]*)"', '\1', 'g') END AS INTEGER) END) IS NULL THEN coalesce(list_position(header, 'product_id'), 0) END, CASE WHEN (CASE WHEN coalesce(list_position(header, 'price'), 0) > 0 THEN fields[coalesce(list_position(header, 'price'), 0)] END) <> '' AND (CASE WHEN regexp_full_match(CASE WHEN (CASE WHEN coalesce(list_position(header, 'price'), 0) > 0 THEN fields[coalesce(list_position(header, 'price'), 0)] END) = '' THEN NULL WHEN regexp_full_match((CASE WHEN coalesce(list_position(header, 'price'), 0) > 0 THEN fields[coalesce(list_position(header, 'price'), 0)] END), '"(?:[^"]|"")*"') THEN replace((CASE WHEN coalesce(list_position(header, 'price'), 0) > 0 THEN fields[coalesce(list_position(header, 'price'), 0)] END)[2:-2], '""', '"') WHEN NOT contains((CASE WHEN coalesce(list_position(header, 'price'), 0) > 0 THEN fields[coalesce(list_position(header, 'price'), 0)] END), '"') THEN (CASE WHEN coalesce(list_position(header, 'price'), 0) > 0 THEN fields[coalesce(list_position(header, 'price'), 0)] END) ELSE regexp_replace((CASE WHEN coalesce(list_position(header, 'price'), 0) > 0 THEN fields[coalesce(list_position(header, 'price'), 0)] END), '"([^"]*)"', '\1', 'g') END, '-?[0-9]+(?:\.[0-9]+)?') THEN try_cast(round(try_cast(CASE WHEN (CASE WHEN coalesce(list_position(header, 'price'), 0) > 0 THEN fields[coalesce(list_position(header, 'price'), 0)] END) = '' THEN NULL WHEN regexp_full_match((CASE WHEN coalesce(list_position(header, 'price'), 0) > 0 THEN fields[coalesce(list_position(header, 'price'), 0)] END), '"(?:[^"]|"")*"') THEN replace((CASE WHEN coalesce(list_position(header, 'price'), 0) > 0 THEN fields[coalesce(list_position(header, 'price'), 0)] END)[2:-2], '""', '"') WHEN NOT contains((CASE WHEN coalesce(list_position(header, 'price'), 0) > 0 THEN fields[coalesce(list_position(header, 'price'), 0)] END), '"') THEN (CASE WHEN coalesce(list_position(header, 'price'), 0) > 0 THEN fields[coalesce(list_position(header, 'price'), 0)] END) ELSE regexp_replace((CASE WHEN coalesce(list_position(header, 'price'), 0) > 0 THEN fields[coalesce(list_position(header, 'price'), 0)] END), '"([^"]*)"', '\1', 'g') END AS DECIMAL(38, 16)), 2) AS DECIMAL(10, 2)) END) IS NULL THEN coalesce(list_position(header, 'price'), 0) END, CASE WHEN (CASE WHEN coalesce(list_position(header, 'user_id'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_id'), 0)] END) <> '' AND (CASE WHEN regexp_full_match(CASE WHEN (CASE WHEN coalesce(list_position(header, 'user_id'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_id'), 0)] END) = '' THEN NULL WHEN regexp_full_match((CASE WHEN coalesce(list_position(header, 'user_id'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_id'), 0)] END), '"(?:[^"]|"")*"') THEN replace((CASE WHEN coalesce(list_position(header, 'user_id'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_id'), 0)] END)[2:-2], '""', '"') WHEN NOT contains((CASE WHEN coalesce(list_position(header, 'user_id'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_id'), 0)] END), '"') THEN (CASE WHEN coalesce(list_position(header, 'user_id'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_id'), 0)] END) ELSE regexp_replace((CASE WHEN coalesce(list_position(header, 'user_id'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_id'), 0)] END), '"([^"]*)"', '\1', 'g') END, '[+-]?[0-9]+') THEN try_cast(CASE WHEN (CASE WHEN coalesce(list_position(header, 'user_id'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_id'), 0)] END) = '' THEN NULL WHEN regexp_full_match((CASE WHEN coalesce(list_position(header, 'user_id'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_id'), 0)] END), '"(?:[^"]|"")*"') THEN replace((CASE WHEN coalesce(list_position(header, 'user_id'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_id'), 0)] END)[2:-2], '""', '"') WHEN NOT contains((CASE WHEN coalesce(list_position(header, 'user_id'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_id'), 0)] END), '"') THEN (CASE WHEN coalesce(list_position(header, 'user_id'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_id'), 0)] END) ELSE regexp_replace((CASE WHEN coalesce(list_position(header, 'user_id'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_id'), 0)] END), '"([^"]*)"', '\1', 'g') END AS BIGINT) END) IS NULL THEN coalesce(list_position(header, 'user_id'), 0) END, CASE WHEN (CASE WHEN coalesce(list_position(header, 'category_id'), 0) > 0 THEN fields[coalesce(list_position(header, 'category_id'), 0)] END) <> '' AND (CASE WHEN regexp_full_match(CASE WHEN (CASE WHEN coalesce(list_position(header, 'category_id'), 0) > 0 THEN fields[coalesce(list_position(header, 'category_id'), 0)] END) = '' THEN NULL WHEN regexp_full_match((CASE WHEN coalesce(list_position(header, 'category_id'), 0) > 0 THEN fields[coalesce(list_position(header, 'category_id'), 0)] END), '"(?:[^"]|"")*"') THEN replace((CASE WHEN coalesce(list_position(header, 'category_id'), 0) > 0 THEN fields[coalesce(list_position(header, 'category_id'), 0)] END)[2:-2], '""', '"') WHEN NOT contains((CASE WHEN coalesce(list_position(header, 'category_id'), 0) > 0 THEN fields[coalesce(list_position(header, 'category_id'), 0)] END), '"') THEN (CASE WHEN coalesce(list_position(header, 'category_id'), 0) > 0 THEN fields[coalesce(list_position(header, 'category_id'), 0)] END) ELSE regexp_replace((CASE WHEN coalesce(list_position(header, 'category_id'), 0) > 0 THEN fields[coalesce(list_position(header, 'category_id'), 0)] END), '"([^"]*)"', '\1', 'g') END, '[+-]?[0-9]+') THEN try_cast(CASE WHEN (CASE WHEN coalesce(list_position(header, 'category_id'), 0) > 0 THEN fields[coalesce(list_position(header, 'category_id'), 0)] END) = '' THEN NULL WHEN regexp_full_match((CASE WHEN coalesce(list_position(header, 'category_id'), 0) > 0 THEN fields[coalesce(list_position(header, 'category_id'), 0)] END), '"(?:[^"]|"")*"') THEN replace((CASE WHEN coalesce(list_position(header, 'category_id'), 0) > 0 THEN fields[coalesce(list_position(header, 'category_id'), 0)] END)[2:-2], '""', '"') WHEN NOT contains((CASE WHEN coalesce(list_position(header, 'category_id'), 0) > 0 THEN fields[coalesce(list_position(header, 'category_id'), 0)] END), '"') THEN (CASE WHEN coalesce(list_position(header, 'category_id'), 0) > 0 THEN fields[coalesce(list_position(header, 'category_id'), 0)] END) ELSE regexp_replace((CASE WHEN coalesce(list_position(header, 'category_id'), 0) > 0 THEN fields[coalesce(list_position(header, 'category_id'), 0)] END), '"([^"]*)"', '\1', 'g') END AS BIGINT) END) IS NULL THEN coalesce(list_position(header, 'category_id'), 0) END, CASE WHEN (CASE WHEN coalesce(list_position(header, 'user_session'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_session'), 0)] END) <> '' AND (CASE WHEN regexp_full_match(CASE WHEN (CASE WHEN coalesce(list_position(header, 'user_session'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_session'), 0)] END) = '' THEN NULL WHEN regexp_full_match((CASE WHEN coalesce(list_position(header, 'user_session'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_session'), 0)] END), '"(?:[^"]|"")*"') THEN replace((CASE WHEN coalesce(list_position(header, 'user_session'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_session'), 0)] END)[2:-2], '""', '"') WHEN NOT contains((CASE WHEN coalesce(list_position(header, 'user_session'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_session'), 0)] END), '"') THEN (CASE WHEN coalesce(list_position(header, 'user_session'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_session'), 0)] END) ELSE regexp_replace((CASE WHEN coalesce(list_position(header, 'user_session'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_session'), 0)] END), '"([^"]*)"', '\1', 'g') END, '\{(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12})\}|(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12})') THEN substr(lower(replace(replace(replace(CASE WHEN (CASE WHEN coalesce(list_position(header, 'user_session'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_session'), 0)] END) = '' THEN NULL WHEN regexp_full_match((CASE WHEN coalesce(list_position(header, 'user_session'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_session'), 0)] END), '"(?:[^"]|"")*"') THEN replace((CASE WHEN coalesce(list_position(header, 'user_session'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_session'), 0)] END)[2:-2], '""', '"') WHEN NOT contains((CASE WHEN coalesce(list_position(header, 'user_session'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_session'), 0)] END), '"') THEN (CASE WHEN coalesce(list_position(header, 'user_session'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_session'), 0)] END) ELSE regexp_replace((CASE WHEN coalesce(list_position(header, 'user_session'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_session'), 0)] END), '"([^"]*)"', '\1', 'g') END, '{', ''), '}', ''), '-', '')), 1, 8) || '-' || substr(lower(replace(replace(replace(CASE WHEN (CASE WHEN coalesce(list_position(header, 'user_session'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_session'), 0)] END) = '' THEN NULL WHEN regexp_full_match((CASE WHEN coalesce(list_position(header, 'user_session'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_session'), 0)] END), '"(?:[^"]|"")*"') THEN replace((CASE WHEN coalesce(list_position(header, 'user_session'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_session'), 0)] END)[2:-2], '""', '"') WHEN NOT contains((CASE WHEN coalesce(list_position(header, 'user_session'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_session'), 0)] END), '"') THEN (CASE WHEN coalesce(list_position(header, 'user_session'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_session'), 0)] END) ELSE regexp_replace((CASE WHEN coalesce(list_position(header, 'user_session'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_session'), 0)] END), '"([^"]*)"', '\1', 'g') END, '{', ''), '}', ''), '-', '')), 9, 4) || '-' || substr(lower(replace(replace(replace(CASE WHEN (CASE WHEN coalesce(list_position(header, 'user_session'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_session'), 0)] END) = '' THEN NULL WHEN regexp_full_match((CASE WHEN coalesce(list_position(header, 'user_session'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_session'), 0)] END), '"(?:[^"]|"")*"') THEN replace((CASE WHEN coalesce(list_position(header, 'user_session'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_session'), 0)] END)[2:-2], '""', '"') WHEN NOT contains((CASE WHEN coalesce(list_position(header, 'user_session'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_session'), 0)] END), '"') THEN (CASE WHEN coalesce(list_position(header, 'user_session'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_session'), 0)] END) ELSE regexp_replace((CASE WHEN coalesce(list_position(header, 'user_session'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_session'), 0)] END), '"([^"]*)"', '\1', 'g') END, '{', ''), '}', ''), '-', '')), 13, 4) || '-' || substr(lower(replace(replace(replace(CASE WHEN (CASE WHEN coalesce(list_position(header, 'user_session'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_session'), 0)] END) = '' THEN NULL WHEN regexp_full_match((CASE WHEN coalesce(list_position(header, 'user_session'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_session'), 0)] END), '"(?:[^"]|"")*"') THEN replace((CASE WHEN coalesce(list_position(header, 'user_session'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_session'), 0)] END)[2:-2], '""', '"') WHEN NOT contains((CASE WHEN coalesce(list_position(header, 'user_session'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_session'), 0)] END), '"') THEN (CASE WHEN coalesce(list_position(header, 'user_session'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_session'), 0)] END) ELSE regexp_replace((CASE WHEN coalesce(list_position(header, 'user_session'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_session'), 0)] END), '"([^"]*)"', '\1', 'g') END, '{', ''), '}', ''), '-', '')), 17, 4) || '-' || substr(lower(replace(replace(replace(CASE WHEN (CASE WHEN coalesce(list_position(header, 'user_session'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_session'), 0)] END) = '' THEN NULL WHEN regexp_full_match((CASE WHEN coalesce(list_position(header, 'user_session'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_session'), 0)] END), '"(?:[^"]|"")*"') THEN replace((CASE WHEN coalesce(list_position(header, 'user_session'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_session'), 0)] END)[2:-2], '""', '"') WHEN NOT contains((CASE WHEN coalesce(list_position(header, 'user_session'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_session'), 0)] END), '"') THEN (CASE WHEN coalesce(list_position(header, 'user_session'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_session'), 0)] END) ELSE regexp_replace((CASE WHEN coalesce(list_position(header, 'user_session'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_session'), 0)] END), '"([^"]*)"', '\1', 'g') END, '{', ''), '}', ''), '-', '')), 21, 12) END) IS NULL THEN coalesce(list_position(header, 'user_session'), 0) END)]
                WHEN false THEN 'text_length'
           END AS reason
    FROM with_header
),
status AS (
    SELECT folder, file_name,
           count(*) FILTER (WHERE line_no > 1) AS data_lines,
           count(*) FILTER (WHERE line_no > 1 AND reason IS NOT NULL) AS bad_lines,
           min(line_no) FILTER (WHERE line_no > 1 AND reason IS NOT NULL) AS first_bad_line
    FROM checked GROUP BY folder, file_name
),
names AS (
    SELECT folder, file_name, nullif(lower(regexp_replace(file_name[1:-5], '[^A-Za-z0-9_]', '', 'g')), '') AS table_name
    FROM (SELECT DISTINCT folder, file_name FROM landing_lines) AS f
    WHERE suffix(file_name, '.csv')
),
named AS (
    SELECT *, table_name IS NOT NULL AND count(*) OVER (PARTITION BY folder, table_name) > 1 AS collides FROM names
),
loaded AS (
    SELECT n.table_name, c.file_name, c.line_no,
           CASE WHEN regexp_full_match(CASE WHEN (CASE WHEN coalesce(list_position(header, 'event_time'), 0) > 0 THEN fields[coalesce(list_position(header, 'event_time'), 0)] END) = '' THEN NULL WHEN regexp_full_match((CASE WHEN coalesce(list_position(header, 'event_time'), 0) > 0 THEN fields[coalesce(list_position(header, 'event_time'), 0)] END), '"(?:[^"]|"")*"') THEN replace((CASE WHEN coalesce(list_position(header, 'event_time'), 0) > 0 THEN fields[coalesce(list_position(header, 'event_time'), 0)] END)[2:-2], '""', '"') WHEN NOT contains((CASE WHEN coalesce(list_position(header, 'event_time'), 0) > 0 THEN fields[coalesce(list_position(header, 'event_time'), 0)] END), '"') THEN (CASE WHEN coalesce(list_position(header, 'event_time'), 0) > 0 THEN fields[coalesce(list_position(header, 'event_time'), 0)] END) ELSE regexp_replace((CASE WHEN coalesce(list_position(header, 'event_time'), 0) > 0 THEN fields[coalesce(list_position(header, 'event_time'), 0)] END), '"([^"]*)"', '\1', 'g') END, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?(?: UTC|[+-][0-9]{2}(?::[0-9]{2})?)?') THEN try_cast(CASE WHEN regexp_matches(CASE WHEN (CASE WHEN coalesce(list_position(header, 'event_time'), 0) > 0 THEN fields[coalesce(list_position(header, 'event_time'), 0)] END) = '' THEN NULL WHEN regexp_full_match((CASE WHEN coalesce(list_position(header, 'event_time'), 0) > 0 THEN fields[coalesce(list_position(header, 'event_time'), 0)] END), '"(?:[^"]|"")*"') THEN replace((CASE WHEN coalesce(list_position(header, 'event_time'), 0) > 0 THEN fields[coalesce(list_position(header, 'event_time'), 0)] END)[2:-2], '""', '"') WHEN NOT contains((CASE WHEN coalesce(list_position(header, 'event_time'), 0) > 0 THEN fields[coalesce(list_position(header, 'event_time'), 0)] END), '"') THEN (CASE WHEN coalesce(list_position(header, 'event_time'), 0) > 0 THEN fields[coalesce(list_position(header, 'event_time'), 0)] END) ELSE regexp_replace((CASE WHEN coalesce(list_position(header, 'event_time'), 0) > 0 THEN fields[coalesce(list_position(header, 'event_time'), 0)] END), '"([^"]*)"', '\1', 'g') END, '(?: UTC|[+-][0-9]{2}(?::[0-9]{2})?)$') THEN CASE WHEN (CASE WHEN coalesce(list_position(header, 'event_time'), 0) > 0 THEN fields[coalesce(list_position(header, 'event_time'), 0)] END) = '' THEN NULL WHEN regexp_full_match((CASE WHEN coalesce(list_position(header, 'event_time'), 0) > 0 THEN fields[coalesce(list_position(header, 'event_time'), 0)] END), '"(?:[^"]|"")*"') THEN replace((CASE WHEN coalesce(list_position(header, 'event_time'), 0) > 0 THEN fields[coalesce(list_position(header, 'event_time'), 0)] END)[2:-2], '""', '"') WHEN NOT contains((CASE WHEN coalesce(list_position(header, 'event_time'), 0) > 0 THEN fields[coalesce(list_position(header, 'event_time'), 0)] END), '"') THEN (CASE WHEN coalesce(list_position(header, 'event_time'), 0) > 0 THEN fields[coalesce(list_position(header, 'event_time'), 0)] END) ELSE regexp_replace((CASE WHEN coalesce(list_position(header, 'event_time'), 0) > 0 THEN fields[coalesce(list_position(header, 'event_time'), 0)] END), '"([^"]*)"', '\1', 'g') END ELSE CASE WHEN (CASE WHEN coalesce(list_position(header, 'event_time'), 0) > 0 THEN fields[coalesce(list_position(header, 'event_time'), 0)] END) = '' THEN NULL WHEN regexp_full_match((CASE WHEN coalesce(list_position(header, 'event_time'), 0) > 0 THEN fields[coalesce(list_position(header, 'event_time'), 0)] END), '"(?:[^"]|"")*"') THEN replace((CASE WHEN coalesce(list_position(header, 'event_time'), 0) > 0 THEN fields[coalesce(list_position(header, 'event_time'), 0)] END)[2:-2], '""', '"') WHEN NOT contains((CASE WHEN coalesce(list_position(header, 'event_time'), 0) > 0 THEN fields[coalesce(list_position(header, 'event_time'), 0)] END), '"') THEN (CASE WHEN coalesce(list_position(header, 'event_time'), 0) > 0 THEN fields[coalesce(list_position(header, 'event_time'), 0)] END) ELSE regexp_replace((CASE WHEN coalesce(list_position(header, 'event_time'), 0) > 0 THEN fields[coalesce(list_position(header, 'event_time'), 0)] END), '"([^"]*)"', '\1', 'g') END || ' UTC' END AS TIMESTAMPTZ) END AS event_time,
       CASE WHEN (CASE WHEN coalesce(list_position(header, 'event_type'), 0) > 0 THEN fields[coalesce(list_position(header, 'event_type'), 0)] END) = '' THEN NULL WHEN regexp_full_match((CASE WHEN coalesce(list_position(header, 'event_type'), 0) > 0 THEN fields[coalesce(list_position(header, 'event_type'), 0)] END), '"(?:[^"]|"")*"') THEN replace((CASE WHEN coalesce(list_position(header, 'event_type'), 0) > 0 THEN fields[coalesce(list_position(header, 'event_type'), 0)] END)[2:-2], '""', '"') WHEN NOT contains((CASE WHEN coalesce(list_position(header, 'event_type'), 0) > 0 THEN fields[coalesce(list_position(header, 'event_type'), 0)] END), '"') THEN (CASE WHEN coalesce(list_position(header, 'event_type'), 0) > 0 THEN fields[coalesce(list_position(header, 'event_type'), 0)] END) ELSE regexp_replace((CASE WHEN coalesce(list_position(header, 'event_type'), 0) > 0 THEN fields[coalesce(list_position(header, 'event_type'), 0)] END), '"([^"]*)"', '\1', 'g') END AS event_type,
       CASE WHEN regexp_full_match(CASE WHEN (CASE WHEN coalesce(list_position(header, 'product_id'), 0) > 0 THEN fields[coalesce(list_position(header, 'product_id'), 0)] END) = '' THEN NULL WHEN regexp_full_match((CASE WHEN coalesce(list_position(header, 'product_id'), 0) > 0 THEN fields[coalesce(list_position(header, 'product_id'), 0)] END), '"(?:[^"]|"")*"') THEN replace((CASE WHEN coalesce(list_position(header, 'product_id'), 0) > 0 THEN fields[coalesce(list_position(header, 'product_id'), 0)] END)[2:-2], '""', '"') WHEN NOT contains((CASE WHEN coalesce(list_position(header, 'product_id'), 0) > 0 THEN fields[coalesce(list_position(header, 'product_id'), 0)] END), '"') THEN (CASE WHEN coalesce(list_position(header, 'product_id'), 0) > 0 THEN fields[coalesce(list_position(header, 'product_id'), 0)] END) ELSE regexp_replace((CASE WHEN coalesce(list_position(header, 'product_id'), 0) > 0 THEN fields[coalesce(list_position(header, 'product_id'), 0)] END), '"([^"]*)"', '\1', 'g') END, '[+-]?[0-9]+') THEN try_cast(CASE WHEN (CASE WHEN coalesce(list_position(header, 'product_id'), 0) > 0 THEN fields[coalesce(list_position(header, 'product_id'), 0)] END) = '' THEN NULL WHEN regexp_full_match((CASE WHEN coalesce(list_position(header, 'product_id'), 0) > 0 THEN fields[coalesce(list_position(header, 'product_id'), 0)] END), '"(?:[^"]|"")*"') THEN replace((CASE WHEN coalesce(list_position(header, 'product_id'), 0) > 0 THEN fields[coalesce(list_position(header, 'product_id'), 0)] END)[2:-2], '""', '"') WHEN NOT contains((CASE WHEN coalesce(list_position(header, 'product_id'), 0) > 0 THEN fields[coalesce(list_position(header, 'product_id'), 0)] END), '"') THEN (CASE WHEN coalesce(list_position(header, 'product_id'), 0) > 0 THEN fields[coalesce(list_position(header, 'product_id'), 0)] END) ELSE regexp_replace((CASE WHEN coalesce(list_position(header, 'product_id'), 0) > 0 THEN fields[coalesce(list_position(header, 'product_id'), 0)] END), '"([^"]*)"', '\1', 'g') END AS INTEGER) END AS product_id,
       CASE WHEN regexp_full_match(CASE WHEN (CASE WHEN coalesce(list_position(header, 'price'), 0) > 0 THEN fields[coalesce(list_position(header, 'price'), 0)] END) = '' THEN NULL WHEN regexp_full_match((CASE WHEN coalesce(list_position(header, 'price'), 0) > 0 THEN fields[coalesce(list_position(header, 'price'), 0)] END), '"(?:[^"]|"")*"') THEN replace((CASE WHEN coalesce(list_position(header, 'price'), 0) > 0 THEN fields[coalesce(list_position(header, 'price'), 0)] END)[2:-2], '""', '"') WHEN NOT contains((CASE WHEN coalesce(list_position(header, 'price'), 0) > 0 THEN fields[coalesce(list_position(header, 'price'), 0)] END), '"') THEN (CASE WHEN coalesce(list_position(header, 'price'), 0) > 0 THEN fields[coalesce(list_position(header, 'price'), 0)] END) ELSE regexp_replace((CASE WHEN coalesce(list_position(header, 'price'), 0) > 0 THEN fields[coalesce(list_position(header, 'price'), 0)] END), '"([^"]*)"', '\1', 'g') END, '-?[0-9]+(?:\.[0-9]+)?') THEN try_cast(round(try_cast(CASE WHEN (CASE WHEN coalesce(list_position(header, 'price'), 0) > 0 THEN fields[coalesce(list_position(header, 'price'), 0)] END) = '' THEN NULL WHEN regexp_full_match((CASE WHEN coalesce(list_position(header, 'price'), 0) > 0 THEN fields[coalesce(list_position(header, 'price'), 0)] END), '"(?:[^"]|"")*"') THEN replace((CASE WHEN coalesce(list_position(header, 'price'), 0) > 0 THEN fields[coalesce(list_position(header, 'price'), 0)] END)[2:-2], '""', '"') WHEN NOT contains((CASE WHEN coalesce(list_position(header, 'price'), 0) > 0 THEN fields[coalesce(list_position(header, 'price'), 0)] END), '"') THEN (CASE WHEN coalesce(list_position(header, 'price'), 0) > 0 THEN fields[coalesce(list_position(header, 'price'), 0)] END) ELSE regexp_replace((CASE WHEN coalesce(list_position(header, 'price'), 0) > 0 THEN fields[coalesce(list_position(header, 'price'), 0)] END), '"([^"]*)"', '\1', 'g') END AS DECIMAL(38, 16)), 2) AS DECIMAL(10, 2)) END AS price,
       CASE WHEN regexp_full_match(CASE WHEN (CASE WHEN coalesce(list_position(header, 'user_id'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_id'), 0)] END) = '' THEN NULL WHEN regexp_full_match((CASE WHEN coalesce(list_position(header, 'user_id'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_id'), 0)] END), '"(?:[^"]|"")*"') THEN replace((CASE WHEN coalesce(list_position(header, 'user_id'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_id'), 0)] END)[2:-2], '""', '"') WHEN NOT contains((CASE WHEN coalesce(list_position(header, 'user_id'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_id'), 0)] END), '"') THEN (CASE WHEN coalesce(list_position(header, 'user_id'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_id'), 0)] END) ELSE regexp_replace((CASE WHEN coalesce(list_position(header, 'user_id'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_id'), 0)] END), '"([^"]*)"', '\1', 'g') END, '[+-]?[0-9]+') THEN try_cast(CASE WHEN (CASE WHEN coalesce(list_position(header, 'user_id'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_id'), 0)] END) = '' THEN NULL WHEN regexp_full_match((CASE WHEN coalesce(list_position(header, 'user_id'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_id'), 0)] END), '"(?:[^"]|"")*"') THEN replace((CASE WHEN coalesce(list_position(header, 'user_id'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_id'), 0)] END)[2:-2], '""', '"') WHEN NOT contains((CASE WHEN coalesce(list_position(header, 'user_id'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_id'), 0)] END), '"') THEN (CASE WHEN coalesce(list_position(header, 'user_id'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_id'), 0)] END) ELSE regexp_replace((CASE WHEN coalesce(list_position(header, 'user_id'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_id'), 0)] END), '"([^"]*)"', '\1', 'g') END AS BIGINT) END AS user_id,
       CASE WHEN regexp_full_match(CASE WHEN (CASE WHEN coalesce(list_position(header, 'user_session'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_session'), 0)] END) = '' THEN NULL WHEN regexp_full_match((CASE WHEN coalesce(list_position(header, 'user_session'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_session'), 0)] END), '"(?:[^"]|"")*"') THEN replace((CASE WHEN coalesce(list_position(header, 'user_session'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_session'), 0)] END)[2:-2], '""', '"') WHEN NOT contains((CASE WHEN coalesce(list_position(header, 'user_session'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_session'), 0)] END), '"') THEN (CASE WHEN coalesce(list_position(header, 'user_session'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_session'), 0)] END) ELSE regexp_replace((CASE WHEN coalesce(list_position(header, 'user_session'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_session'), 0)] END), '"([^"]*)"', '\1', 'g') END, '\{(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12})\}|(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12})') THEN substr(lower(replace(replace(replace(CASE WHEN (CASE WHEN coalesce(list_position(header, 'user_session'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_session'), 0)] END) = '' THEN NULL WHEN regexp_full_match((CASE WHEN coalesce(list_position(header, 'user_session'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_session'), 0)] END), '"(?:[^"]|"")*"') THEN replace((CASE WHEN coalesce(list_position(header, 'user_session'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_session'), 0)] END)[2:-2], '""', '"') WHEN NOT contains((CASE WHEN coalesce(list_position(header, 'user_session'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_session'), 0)] END), '"') THEN (CASE WHEN coalesce(list_position(header, 'user_session'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_session'), 0)] END) ELSE regexp_replace((CASE WHEN coalesce(list_position(header, 'user_session'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_session'), 0)] END), '"([^"]*)"', '\1', 'g') END, '{', ''), '}', ''), '-', '')), 1, 8) || '-' || substr(lower(replace(replace(replace(CASE WHEN (CASE WHEN coalesce(list_position(header, 'user_session'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_session'), 0)] END) = '' THEN NULL WHEN regexp_full_match((CASE WHEN coalesce(list_position(header, 'user_session'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_session'), 0)] END), '"(?:[^"]|"")*"') THEN replace((CASE WHEN coalesce(list_position(header, 'user_session'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_session'), 0)] END)[2:-2], '""', '"') WHEN NOT contains((CASE WHEN coalesce(list_position(header, 'user_session'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_session'), 0)] END), '"') THEN (CASE WHEN coalesce(list_position(header, 'user_session'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_session'), 0)] END) ELSE regexp_replace((CASE WHEN coalesce(list_position(header, 'user_session'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_session'), 0)] END), '"([^"]*)"', '\1', 'g') END, '{', ''), '}', ''), '-', '')), 9, 4) || '-' || substr(lower(replace(replace(replace(CASE WHEN (CASE WHEN coalesce(list_position(header, 'user_session'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_session'), 0)] END) = '' THEN NULL WHEN regexp_full_match((CASE WHEN coalesce(list_position(header, 'user_session'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_session'), 0)] END), '"(?:[^"]|"")*"') THEN replace((CASE WHEN coalesce(list_position(header, 'user_session'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_session'), 0)] END)[2:-2], '""', '"') WHEN NOT contains((CASE WHEN coalesce(list_position(header, 'user_session'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_session'), 0)] END), '"') THEN (CASE WHEN coalesce(list_position(header, 'user_session'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_session'), 0)] END) ELSE regexp_replace((CASE WHEN coalesce(list_position(header, 'user_session'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_session'), 0)] END), '"([^"]*)"', '\1', 'g') END, '{', ''), '}', ''), '-', '')), 13, 4) || '-' || substr(lower(replace(replace(replace(CASE WHEN (CASE WHEN coalesce(list_position(header, 'user_session'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_session'), 0)] END) = '' THEN NULL WHEN regexp_full_match((CASE WHEN coalesce(list_position(header, 'user_session'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_session'), 0)] END), '"(?:[^"]|"")*"') THEN replace((CASE WHEN coalesce(list_position(header, 'user_session'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_session'), 0)] END)[2:-2], '""', '"') WHEN NOT contains((CASE WHEN coalesce(list_position(header, 'user_session'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_session'), 0)] END), '"') THEN (CASE WHEN coalesce(list_position(header, 'user_session'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_session'), 0)] END) ELSE regexp_replace((CASE WHEN coalesce(list_position(header, 'user_session'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_session'), 0)] END), '"([^"]*)"', '\1', 'g') END, '{', ''), '}', ''), '-', '')), 17, 4) || '-' || substr(lower(replace(replace(replace(CASE WHEN (CASE WHEN coalesce(list_position(header, 'user_session'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_session'), 0)] END) = '' THEN NULL WHEN regexp_full_match((CASE WHEN coalesce(list_position(header, 'user_session'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_session'), 0)] END), '"(?:[^"]|"")*"') THEN replace((CASE WHEN coalesce(list_position(header, 'user_session'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_session'), 0)] END)[2:-2], '""', '"') WHEN NOT contains((CASE WHEN coalesce(list_position(header, 'user_session'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_session'), 0)] END), '"') THEN (CASE WHEN coalesce(list_position(header, 'user_session'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_session'), 0)] END) ELSE regexp_replace((CASE WHEN coalesce(list_position(header, 'user_session'), 0) > 0 THEN fields[coalesce(list_position(header, 'user_session'), 0)] END), '"([^"]*)"', '\1', 'g') END, '{', ''), '}', ''), '-', '')), 21, 12) END AS user_session
    FROM checked AS c
    JOIN status AS s USING (folder, file_name)
    JOIN named AS n USING (folder, file_name)
    WHERE c.folder = 'customer' AND c.line_no > 1 AND s.bad_lines = 0 AND n.table_name IS NOT NULL
),
reloaded AS (
    SELECT DISTINCT n.table_name
    FROM status AS s JOIN named AS n USING (folder, file_name)
    WHERE s.folder = 'customer' AND s.bad_lines = 0 AND n.table_name IS NOT NULL
),
history AS (
    SELECT event_time, event_type, product_id, price, user_id, user_session, src_file FROM event_log
    WHERE src_file NOT IN (SELECT table_name FROM reloaded)
    UNION ALL
    SELECT event_time, event_type, product_id, price, user_id, user_session, table_name AS src_file FROM loaded
),
new_items AS (
    SELECT CASE WHEN regexp_full_match(CASE WHEN (CASE WHEN coalesce(list_position(header, 'product_id'), 0) > 0 THEN fields[coalesce(list_position(header, 'product_id'), 0)] END) = '' THEN NULL WHEN regexp_full_match((CASE WHEN coalesce(list_position(header, 'product_id'), 0) > 0 THEN fields[coalesce(list_position(header, 'product_id'), 0)] END), '"(?:[^"]|"")*"') THEN replace((CASE WHEN coalesce(list_position(header, 'product_id'), 0) > 0 THEN fields[coalesce(list_position(header, 'product_id'), 0)] END)[2:-2], '""', '"') WHEN NOT contains((CASE WHEN coalesce(list_position(header, 'product_id'), 0) > 0 THEN fields[coalesce(list_position(header, 'product_id'), 0)] END), '"') THEN (CASE WHEN coalesce(list_position(header, 'product_id'), 0) > 0 THEN fields[coalesce(list_position(header, 'product_id'), 0)] END) ELSE regexp_replace((CASE WHEN coalesce(list_position(header, 'product_id'), 0) > 0 THEN fields[coalesce(list_position(header, 'product_id'), 0)] END), '"([^"]*)"', '\1', 'g') END, '[+-]?[0-9]+') THEN try_cast(CASE WHEN (CASE WHEN coalesce(list_position(header, 'product_id'), 0) > 0 THEN fields[coalesce(list_position(header, 'product_id'), 0)] END) = '' THEN NULL WHEN regexp_full_match((CASE WHEN coalesce(list_position(header, 'product_id'), 0) > 0 THEN fields[coalesce(list_position(header, 'product_id'), 0)] END), '"(?:[^"]|"")*"') THEN replace((CASE WHEN coalesce(list_position(header, 'product_id'), 0) > 0 THEN fields[coalesce(list_position(header, 'product_id'), 0)] END)[2:-2], '""', '"') WHEN NOT contains((CASE WHEN coalesce(list_position(header, 'product_id'), 0) > 0 THEN fields[coalesce(list_position(header, 'product_id'), 0)] END), '"') THEN (CASE WHEN coalesce(list_position(header, 'product_id'), 0) > 0 THEN fields[coalesce(list_position(header, 'product_id'), 0)] END) ELSE regexp_replace((CASE WHEN coalesce(list_position(header, 'product_id'), 0) > 0 THEN fields[coalesce(list_position(header, 'product_id'), 0)] END), '"([^"]*)"', '\1', 'g') END AS INTEGER) END AS product_id,
           CASE WHEN regexp_full_match(CASE WHEN (CASE WHEN coalesce(list_position(header, 'category_id'), 0) > 0 THEN fields[coalesce(list_position(header, 'category_id'), 0)] END) = '' THEN NULL WHEN regexp_full_match((CASE WHEN coalesce(list_position(header, 'category_id'), 0) > 0 THEN fields[coalesce(list_position(header, 'category_id'), 0)] END), '"(?:[^"]|"")*"') THEN replace((CASE WHEN coalesce(list_position(header, 'category_id'), 0) > 0 THEN fields[coalesce(list_position(header, 'category_id'), 0)] END)[2:-2], '""', '"') WHEN NOT contains((CASE WHEN coalesce(list_position(header, 'category_id'), 0) > 0 THEN fields[coalesce(list_position(header, 'category_id'), 0)] END), '"') THEN (CASE WHEN coalesce(list_position(header, 'category_id'), 0) > 0 THEN fields[coalesce(list_position(header, 'category_id'), 0)] END) ELSE regexp_replace((CASE WHEN coalesce(list_position(header, 'category_id'), 0) > 0 THEN fields[coalesce(list_position(header, 'category_id'), 0)] END), '"([^"]*)"', '\1', 'g') END, '[+-]?[0-9]+') THEN try_cast(CASE WHEN (CASE WHEN coalesce(list_position(header, 'category_id'), 0) > 0 THEN fields[coalesce(list_position(header, 'category_id'), 0)] END) = '' THEN NULL WHEN regexp_full_match((CASE WHEN coalesce(list_position(header, 'category_id'), 0) > 0 THEN fields[coalesce(list_position(header, 'category_id'), 0)] END), '"(?:[^"]|"")*"') THEN replace((CASE WHEN coalesce(list_position(header, 'category_id'), 0) > 0 THEN fields[coalesce(list_position(header, 'category_id'), 0)] END)[2:-2], '""', '"') WHEN NOT contains((CASE WHEN coalesce(list_position(header, 'category_id'), 0) > 0 THEN fields[coalesce(list_position(header, 'category_id'), 0)] END), '"') THEN (CASE WHEN coalesce(list_position(header, 'category_id'), 0) > 0 THEN fields[coalesce(list_position(header, 'category_id'), 0)] END) ELSE regexp_replace((CASE WHEN coalesce(list_position(header, 'category_id'), 0) > 0 THEN fields[coalesce(list_position(header, 'category_id'), 0)] END), '"([^"]*)"', '\1', 'g') END AS BIGINT) END AS category_id,
           CASE WHEN (CASE WHEN coalesce(list_position(header, 'category_code'), 0) > 0 THEN fields[coalesce(list_position(header, 'category_code'), 0)] END) = '' THEN NULL WHEN regexp_full_match((CASE WHEN coalesce(list_position(header, 'category_code'), 0) > 0 THEN fields[coalesce(list_position(header, 'category_code'), 0)] END), '"(?:[^"]|"")*"') THEN replace((CASE WHEN coalesce(list_position(header, 'category_code'), 0) > 0 THEN fields[coalesce(list_position(header, 'category_code'), 0)] END)[2:-2], '""', '"') WHEN NOT contains((CASE WHEN coalesce(list_position(header, 'category_code'), 0) > 0 THEN fields[coalesce(list_position(header, 'category_code'), 0)] END), '"') THEN (CASE WHEN coalesce(list_position(header, 'category_code'), 0) > 0 THEN fields[coalesce(list_position(header, 'category_code'), 0)] END) ELSE regexp_replace((CASE WHEN coalesce(list_position(header, 'category_code'), 0) > 0 THEN fields[coalesce(list_position(header, 'category_code'), 0)] END), '"([^"]*)"', '\1', 'g') END AS category_code,
           CASE WHEN (CASE WHEN coalesce(list_position(header, 'brand'), 0) > 0 THEN fields[coalesce(list_position(header, 'brand'), 0)] END) = '' THEN NULL WHEN regexp_full_match((CASE WHEN coalesce(list_position(header, 'brand'), 0) > 0 THEN fields[coalesce(list_position(header, 'brand'), 0)] END), '"(?:[^"]|"")*"') THEN replace((CASE WHEN coalesce(list_position(header, 'brand'), 0) > 0 THEN fields[coalesce(list_position(header, 'brand'), 0)] END)[2:-2], '""', '"') WHEN NOT contains((CASE WHEN coalesce(list_position(header, 'brand'), 0) > 0 THEN fields[coalesce(list_position(header, 'brand'), 0)] END), '"') THEN (CASE WHEN coalesce(list_position(header, 'brand'), 0) > 0 THEN fields[coalesce(list_position(header, 'brand'), 0)] END) ELSE regexp_replace((CASE WHEN coalesce(list_position(header, 'brand'), 0) > 0 THEN fields[coalesce(list_position(header, 'brand'), 0)] END), '"([^"]*)"', '\1', 'g') END AS brand
    FROM checked AS c
    JOIN status AS s USING (folder, file_name)
    WHERE c.folder = 'item' AND c.line_no > 1 AND s.bad_lines = 0
),
items AS (
    SELECT product_id, category_id, category_code, brand FROM item_catalog
    UNION ALL
    SELECT * FROM new_items
),
merged AS (
    SELECT event_time, event_type, product_id, price, user_id, user_session
    FROM history
    WHERE src_file LIKE 'data_202%_%'
      AND EXISTS (SELECT 1 FROM history AS t WHERE t.src_file LIKE 'data_2022_%')
),
first_events AS (
    SELECT min(event_time) AS event_time, event_type, product_id, price, user_id, user_session
    FROM merged
    GROUP BY event_type, product_id, price, user_id, user_session
)
SELECT e.event_time, e.event_type, e.product_id, e.price, e.user_id, e.user_session,
       i.category_id, i.category_code, i.brand
FROM first_events AS e
LEFT JOIN items AS i ON e.product_id = i.product_id
