-- The members of a character class for Unicode white space.
\s\x{0B}\x{85}\p{Z}
