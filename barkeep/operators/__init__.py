"""DataFrame operators over bars, pages and series state."""
