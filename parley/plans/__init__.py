"""End-to-end jobs over a folder of stored tables. Each public function takes (spark, root) and returns
a DataFrame; ``*_SQL`` constants beside them state the same result in DuckDB SQL over views named after
the tables, and the tests compare the two."""
