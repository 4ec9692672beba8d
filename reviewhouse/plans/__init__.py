"""The warehouse tables, reports and analytics, as DataFrame builders."""
