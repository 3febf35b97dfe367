-- Review text cells of the day made safe for XML: control characters that are not
-- whitespace removed (vertical tab and form feed too), CR/LF/tab runs folded to one
-- space, then the five XML specials escaped, ampersand first.
, cells AS (
  SELECT r.result_id || ':' || m.hit_index || ':' || m.match_index AS match_id,
         unnest(['name_figurant', 'payment_purpose', 'receiver_name', 'payer_name']) AS field,
         unnest([h.name_figurant, r.payment_purpose, r.receiver_name, r.payer_name]) AS value
  FROM matches m
  JOIN hits h ON h.result_id = m.result_id AND h.hit_index = m.hit_index AND h.date = m.date
  JOIN results r ON r.result_id = m.result_id AND r.date = m.date
  WHERE m.date = DATE '2025-03-15' AND r.resolution <> 'empty'
), clean AS (
  SELECT match_id, field,
         replace(replace(replace(replace(replace(
           regexp_replace(regexp_replace(coalesce(value, ''), '[\x00-\x08\x0B\x0C\x0E-\x1F\x7F-\x84\x86-\x9F]', '', 'g'),
                          '[\r\n\t]+', ' ', 'g'),
           '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&apos;') AS value
  FROM cells
)
SELECT match_id,
       max(value) FILTER (WHERE field = 'name_figurant') AS name_figurant,
       max(value) FILTER (WHERE field = 'payment_purpose') AS payment_purpose,
       max(value) FILTER (WHERE field = 'receiver_name') AS receiver_name,
       max(value) FILTER (WHERE field = 'payer_name') AS payer_name
FROM clean GROUP BY match_id
