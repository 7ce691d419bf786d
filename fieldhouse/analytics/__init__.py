"""Views, statistics and ratings computed from the store and the response log."""
