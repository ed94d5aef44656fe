"""Jobs that bind operators to a folder of tables: one function per report or stage."""
