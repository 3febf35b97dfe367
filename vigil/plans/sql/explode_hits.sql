SELECT result_id, hit_index, date, list_code, name_figurant, president_group, auto_login, resolution, bypass_name,
       is_bypass, has_exclusion, exclusion_phrase, exclusion_name_list
FROM hits
