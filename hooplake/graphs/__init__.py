"""Player graph analysis: teammate networks and entity resolution across player ids."""
