-- uses: clean_usage
FROM clean_usage
