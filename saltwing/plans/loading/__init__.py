"""Jobs that create tables and load export files into them."""
