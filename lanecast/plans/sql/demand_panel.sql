-- uses: both_panels
SELECT * EXCLUDE (panel) FROM both_panels WHERE panel = 'all'
