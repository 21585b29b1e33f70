"""Marketing audiences and customer lifecycle analytics."""
