"""Jobs: named plans that read a data folder and return a DataFrame."""
