"""Transform raw ERP tables into cleaned tables and a star schema."""
