SELECT trim(r.member_id, ' ') AS member_id, count(*) AS rides_count, count(DISTINCT r.load_id) AS loads
FROM landed_rides r ANTI JOIN landed_members m ON trim(r.member_id, ' ') = trim(m.member_id, ' ')
WHERE trim(r.member_id, ' ') != ''
GROUP BY 1
