-- uses: districts_of_homes, moves = value_moves districts_of_homes district
SELECT * FROM moves
