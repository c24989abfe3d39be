"""Reading and writing the stored tables, and the API-to-document landing path."""
