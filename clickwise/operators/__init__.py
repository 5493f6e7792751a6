"""DataFrame-to-DataFrame transformations. They are parameterized by column names and perform no file I/O."""
