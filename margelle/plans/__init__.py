"""End-to-end jobs. Each job reads the stored tables of a folder and returns a
DataFrame; jobs with durable outputs also write and publish them."""
