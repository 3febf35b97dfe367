-- Stored exclusion flag, phrase text and name list of every hit.
SELECT msg_partition, msg_offset, hit_index,
       coalesce(json_type(phrases) = 'ARRAY' AND json_array_length(phrases) > 0, false) AS has_exclusion,
       CASE WHEN json_type(phrases) = 'ARRAY'
            THEN array_to_string(list_filter(json_extract_string(phrases, '$[*]'), lambda x: x IS NOT NULL), '; ')
            ELSE '' END AS exclusion_phrase,
       coalesce(CAST(name_list AS VARCHAR), '') AS exclusion_name_list
FROM resp_hits
