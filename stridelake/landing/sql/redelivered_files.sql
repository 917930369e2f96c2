WITH delivered AS (
    SELECT feed, filepath, list(rawline ORDER BY linenumber) AS content, min(landedat) AS arrival
    FROM landing_lines
    GROUP BY feed, filepath
)
SELECT feed, filepath, first_value(filepath) OVER copies AS original_filepath, len(content) AS line_count,
    arrival - first_value(arrival) OVER copies AS delay_ms
FROM delivered
WINDOW copies AS (PARTITION BY feed, content ORDER BY arrival, filepath)
QUALIFY filepath <> original_filepath
