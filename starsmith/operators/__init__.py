"""Generic DataFrame operators for dimensional loading, independent of the sales domain and its column names."""
