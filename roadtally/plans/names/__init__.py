"""Group misspelt names and match them to known makes."""
