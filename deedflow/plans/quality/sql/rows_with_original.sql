-- The rows $1, each with a copy of itself that cleaning leaves alone.
SELECT *, whole_row AS original FROM $1 whole_row
