"""DataFrame-to-DataFrame operators: funnel, app-name lookups, user keys, tags, profiles, linking."""
