SELECT CAST(b.x AS INTEGER) AS bucket,
       (SELECT count(*) FROM members WHERE age >= b.x AND age < b.x + 5) AS n
FROM range(0, 85, 5) AS b(x) ORDER BY bucket
