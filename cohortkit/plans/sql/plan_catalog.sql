-- The plan list as stored.
SELECT plan_id, plan_name, price FROM plans
