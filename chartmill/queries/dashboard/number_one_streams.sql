-- The streams earned at rank 1.
SELECT sum(streams)::BIGINT AS streams FROM chart_entries WHERE rank = 1
