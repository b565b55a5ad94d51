"""Generic warehouse operators that work on any table and are independent of the tracker schema."""
