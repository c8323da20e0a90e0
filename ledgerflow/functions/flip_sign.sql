-- Each journal line's balance and its negation.
SELECT id, balance, 0 - balance AS flipped FROM move_lines
