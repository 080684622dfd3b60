-- Each record's distinct utilities, in order of first appearance.
WITH named AS (
    SELECT sid, trim(piece, ' ') AS utility, min(place) AS first_place
    FROM ev_registration, unnest(string_split(electric_utility, '|')) WITH ORDINALITY AS pieces(piece, place)
    WHERE utility <> '' GROUP BY ALL
)
SELECT sid, utility, row_number() OVER (PARTITION BY sid ORDER BY first_place)::int AS ordinal,
    1 / count(*) OVER (PARTITION BY sid) AS weight
FROM named
