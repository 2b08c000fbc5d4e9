SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM (SELECT word, CAST(count(*) AS BIGINT) AS count
      FROM (SELECT unnest(string_split(value, ' ')) AS word FROM notice_lines) GROUP BY word)
ORDER BY rank LIMIT 20
