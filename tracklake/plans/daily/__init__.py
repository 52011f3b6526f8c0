"""The daily pipeline: transforms raw records into formatted tables, usage tables and search documents."""
