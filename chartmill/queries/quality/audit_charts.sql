-- What could distort the figures of each loaded chart, with the viral ones apart.
-- uses: dedupe_chart_entries
SELECT chart_date, country, chart_type, chart_kind, count(*) AS distinct_lines,
       sum(copies)::BIGINT - count(*) AS repeated_lines, count(*) - count(place) AS lines_without_rank,
       if(chart_kind = 'viral', 0, count(*) - count(streams)) AS lines_without_streams,
       coalesce(max(place), 0) - count(DISTINCT place) AS skipped_ranks,
       count(DISTINCT place) FILTER (holders > 1) AS shared_ranks,
       make_timestamp(epoch_us(min(first_loaded_at)))::DATE - chart_date AS days_until_loaded
FROM (
    SELECT *, if(rank >= 1, rank, NULL) AS place,
           count(*) OVER (PARTITION BY chart_date, country, chart_type, chart_kind, rank) AS holders
    FROM (
        SELECT *, CASE
            WHEN streams IS NOT NULL THEN 'regional'
            WHEN count(streams) OVER chart = 0 OR avg(rank) OVER alike <= count(*) OVER alike THEN 'viral'
            ELSE 'regional'
        END AS chart_kind
        FROM dedupe_chart_entries
        WINDOW chart AS (PARTITION BY chart_date, country, chart_type),
               alike AS (PARTITION BY chart_date, country, chart_type, streams IS NULL)
    )
)
GROUP BY 1, 2, 3, 4
