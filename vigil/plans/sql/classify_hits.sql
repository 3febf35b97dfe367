-- Resolution of every hit of every parseable response.
SELECT msg_partition, msg_offset, hit_index, resolution FROM resp_hits
