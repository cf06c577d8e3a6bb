"""DataFrame -> DataFrame operators shared by the analysis plans."""
