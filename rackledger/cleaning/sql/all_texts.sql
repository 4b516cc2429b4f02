-- uses: raw_cells, feed_lines
SELECT cell FROM raw_cells UNION SELECT unnest(f) FROM feed_lines
