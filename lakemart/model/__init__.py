"""The warehouse data model: its tables, the two sales feeds and the entities they describe."""
