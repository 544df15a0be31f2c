FROM ${episode_summary}
