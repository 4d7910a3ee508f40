# Made-up rows: nulls, empty and blank texts, repeated texts, and one very long text.
ODD_ROWS = [(1, None), (2, ""), (3, " \n\t "), (4, "one two three four five"), (5, "one two three four five"),
            (6, "Ünïcode 日本 ▁ 🎉  two  spaces\n\n\nend "), (7, "word " * 60_000), (8, "!!! 123")]
