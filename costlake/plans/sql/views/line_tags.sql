-- The distinct tags of each line whose tags are a JSON object.
SELECT DISTINCT line_id,
       translate(tag.key, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS tag_key,
       tag.value AS tag_value
FROM (SELECT line_id, unnest(map_entries(members::MAP(VARCHAR, VARCHAR))) AS tag
      FROM (SELECT line_id, CASE WHEN try(json_type(tags)) = 'OBJECT' THEN tags::JSON END AS members
            FROM cost_lines))
