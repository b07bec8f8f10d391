"""Reports and jobs over the star, each returning a DataFrame for the caller to act on."""
