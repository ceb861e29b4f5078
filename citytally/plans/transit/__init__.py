"""Transit service status updates, scraped as strings like `A,C,E : Delays`."""
