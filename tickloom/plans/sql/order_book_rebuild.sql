WITH $books
SELECT * FROM books
