-- feed rows
SELECT poll, CAST(rank AS INTEGER) AS rank, bikepoint_id, name, bikes_available, docks_total
FROM (
    SELECT *, row_number() OVER (PARTITION BY poll ORDER BY bikes_available ASC NULLS FIRST,
                                 bikepoint_id ASC NULLS FIRST, pos) AS rank
    FROM bike
) WHERE rank <= 15
