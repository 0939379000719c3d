WITH bounds AS (
  SELECT topic, "partition", min("offset") AS f, max("offset") + 1 AS e FROM profile_log GROUP BY 1, 2),
r AS (
  SELECT q.request_id, q.topic, q."partition", q.start_offset AS s, coalesce(b.f, 0) AS f, coalesce(b.e, 0) AS e
  FROM replay_requests q LEFT JOIN bounds b USING (topic, "partition")),
p AS (
  SELECT request_id, topic, "partition", CASE WHEN s BETWEEN f AND e THEN s ELSE f END AS from_offset,
         e AS until_offset FROM r)
SELECT p.request_id, p.topic, p."partition", p.from_offset, p.until_offset,
       (SELECT count(*) FROM profile_log m WHERE m.topic = p.topic AND m."partition" = p."partition"
          AND m."offset" >= p.from_offset AND m."offset" < p.until_offset) AS n_messages
FROM p
