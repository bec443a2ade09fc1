-- uses: windowed_panel
SELECT * FROM windowed_panel WHERE days_before >= 28
