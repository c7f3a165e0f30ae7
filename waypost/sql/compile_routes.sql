-- Every route joined to its path, compiled to rule text; unparsable rules are left out.
WITH hosts AS (SELECT CAST(value AS BIGINT) AS host_id, min(name) AS name
  FROM host_entries
  WHERE regexp_full_match(value, '-?[0-9]+') AND TRY_CAST(value AS BIGINT) BETWEEN -2147483648 AND 2147483647
  GROUP BY 1),
j AS (
  SELECT r.route_id, r.name, r.route_json, r.uses_common_filters, r.activate_at, p.uri, p.has_star, p.is_regex,
         CASE WHEN len(coalesce(r.host_ids, [])) > 0 THEN r.host_ids ELSE p.host_ids END AS eff
  FROM routes r JOIN paths p ON r.path_id = p.path_id
  ),
v AS (SELECT *, CASE WHEN json_valid(route_json) THEN CAST(route_json AS JSON) END AS js FROM j),
ok AS (
  SELECT * FROM v
  WHERE js IS NOT NULL AND json_type(js) = 'OBJECT'
    AND (json_type(js, '$.predicates') IS NULL OR json_type(js, '$.predicates') = 'NULL' OR (
        json_type(js, '$.predicates') = 'ARRAY' AND coalesce(list_bool_and(list_transform(json_extract(js, '$.predicates[*]'), lambda e:
          json_type(e) = 'OBJECT' AND coalesce(json_type(e, '$.name') = 'VARCHAR', false)
          AND coalesce(json_type(e, '$.args') = 'ARRAY', false)
          AND coalesce(list_bool_and(list_transform(json_extract(e, '$.args[*]'), lambda a:
                json_type(a) = 'OBJECT' AND coalesce(json_type(a, '$.value') = 'VARCHAR', false)
                AND coalesce(json_type(a, '$.type') = 'VARCHAR', false)
                AND coalesce(json_extract_string(a, '$.type') IN ('string', 'regex', 'number'), false))), true))), true)))
    AND (json_type(js, '$.filters') IS NULL OR json_type(js, '$.filters') = 'NULL' OR (
        json_type(js, '$.filters') = 'ARRAY' AND coalesce(list_bool_and(list_transform(json_extract(js, '$.filters[*]'), lambda e:
          json_type(e) = 'OBJECT' AND coalesce(json_type(e, '$.name') = 'VARCHAR', false)
          AND coalesce(json_type(e, '$.args') = 'ARRAY', false)
          AND coalesce(list_bool_and(list_transform(json_extract(e, '$.args[*]'), lambda a:
                json_type(a) = 'OBJECT' AND coalesce(json_type(a, '$.value') = 'VARCHAR', false)
                AND coalesce(json_type(a, '$.type') = 'VARCHAR', false)
                AND coalesce(json_extract_string(a, '$.type') IN ('string', 'regex', 'number'), false))), true))), true)))
    AND (json_type(js, '$.endpoint') IS NULL OR json_type(js, '$.endpoint') IN ('NULL', 'VARCHAR'))),
t AS (
  SELECT *,
    (SELECT coalesce(list(h.name ORDER BY h.host_id), []) FROM (SELECT DISTINCT unnest(eff) AS id) u JOIN hosts h ON h.host_id = u.id) AS host_names,
    json_extract_string(js, '$.endpoint') AS endpoint
  FROM ok),
e AS (
  SELECT *,
    name || ': ' || array_to_string(
      [CASE WHEN is_regex THEN 'PathRegexp(/' || uri || '/)' WHEN has_star THEN 'PathSubtree("' || uri || '")' ELSE 'Path("' || uri || '")' END,
       'Host(/^(' || array_to_string(list_transform(host_names, lambda n: replace(n, '.', '[.]')), '|') || ')$/)']
      || list_transform(coalesce(json_extract(js, '$.predicates[*]'), []), lambda e:
          json_extract_string(e, '$.name') || '(' || array_to_string(list_transform(coalesce(json_extract(e, '$.args[*]'), []), lambda a:
            CASE json_extract_string(a, '$.type')
              WHEN 'string' THEN '"' || json_extract_string(a, '$.value') || '"'
              WHEN 'regex' THEN '/^' || json_extract_string(a, '$.value') || '$/'
              ELSE json_extract_string(a, '$.value') END), ',') || ')'), ' && ')
    || chr(10) || array_to_string(list_transform(
         (CASE WHEN uses_common_filters THEN ['prepend(1)', 'prepend(2)'] ELSE [] END)
         || list_transform(coalesce(json_extract(js, '$.filters[*]'), []), lambda e:
          json_extract_string(e, '$.name') || '(' || array_to_string(list_transform(coalesce(json_extract(e, '$.args[*]'), []), lambda a:
            CASE json_extract_string(a, '$.type')
              WHEN 'string' THEN '"' || json_extract_string(a, '$.value') || '"'
              WHEN 'regex' THEN '/^' || json_extract_string(a, '$.value') || '$/'
              ELSE json_extract_string(a, '$.value') END), ',') || ')')
         || (CASE WHEN uses_common_filters THEN ['append(1)', 'append(2)'] ELSE [] END), lambda f: ' -> ' || f), chr(10))
    || chr(10) || ' -> ' ||
    CASE WHEN endpoint IN ('<shunt>', '<loopback>') THEN endpoint WHEN endpoint IS NULL OR endpoint = '' THEN '<shunt>'
         ELSE '"' || endpoint || '"' END AS eskip
  FROM t)
SELECT route_id, name, eskip FROM e
