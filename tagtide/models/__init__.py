"""Models trained on posts: sentiment, tag suggestions, forecasts, hotspots and topics."""
