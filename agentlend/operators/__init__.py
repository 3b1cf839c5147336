"""DataFrame to DataFrame operators of the pre-approval work."""
