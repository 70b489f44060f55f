"""Pattern mining and predictive models, trained on the full event dataset by distributed jobs."""
