"""Database maintenance: table loads, foreign key checks, lookup layouts and change merges."""
