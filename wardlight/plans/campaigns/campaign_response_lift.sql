-- uses: touch_windows
SELECT * EXCLUDE (engaged_flag) FROM touch_windows
