-- Every copy of a payload after its first delivery.
SELECT seq, first_seq, copies
FROM (SELECT seq, min(seq) OVER (PARTITION BY payload) AS first_seq,
             count(*) OVER (PARTITION BY payload) AS copies
      FROM shipped_events) AS s
WHERE seq > first_seq
