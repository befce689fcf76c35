"""The warehouse and the jobs that keep it up to date: land, merge, build the marts, audit."""
