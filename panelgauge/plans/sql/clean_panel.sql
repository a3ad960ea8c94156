-- uses: filled_panels
SELECT * EXCLUDE (fit) FROM filled_panels WHERE fit = 'facts'
