"""Column expressions: parsing, months, bands, loss arithmetic and Markov chain algebra."""
