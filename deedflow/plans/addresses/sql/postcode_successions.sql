-- uses: postcodes_of_homes, moves = value_moves postcodes_of_homes postcode
SELECT * FROM moves
