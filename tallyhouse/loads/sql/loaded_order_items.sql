-- The incremental table of priced lines after the last run.
-- uses: stored_items_by_run
SELECT * EXCLUDE (run_no, state, part_key, supplier_key) FROM stored_items_by_run WHERE run_no = 3
