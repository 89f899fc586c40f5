"""Column expressions: rating eligibility and recency, titles and genres, landed-line parsing."""
