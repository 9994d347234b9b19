"""DataFrame operators: layer transforms, star schema, profiles, dashboard figures,
landing audits, notifications, approximate summaries and models."""
