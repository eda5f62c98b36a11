"""Creation and maintenance of the star schema."""
