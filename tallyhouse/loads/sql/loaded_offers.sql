-- Every offer as it was in the first state that had it.
-- uses: offers_by_state
SELECT * EXCLUDE (state, is_first) FROM offers_by_state WHERE is_first
