SELECT * FROM torque_episodes
