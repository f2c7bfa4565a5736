"""DataFrame -> DataFrame building blocks of the loader."""
